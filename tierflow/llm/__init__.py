"""Training-data preparation: deduplication, filtering, language, licences and tokens of document tables."""
