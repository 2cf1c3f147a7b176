"""Training-data preparation: filtering, de-duplicating, mixing and formatting text corpora."""
