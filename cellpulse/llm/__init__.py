"""Training-data preparation for language models: cleaning, deduplication,
mixing, tokenising, packing and sharding of text collections as Spark jobs."""
