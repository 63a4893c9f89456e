"""Building a text corpus for training language models: deduplication, language labels, source
mixing, sharding, archives and token files, each as a Spark job."""
