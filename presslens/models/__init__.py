"""Models trained with Spark directly on the corpus, so no pretrained models need to be downloaded."""
