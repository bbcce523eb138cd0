"""DataFrame -> DataFrame building blocks for ads, words, topics and profiles."""
