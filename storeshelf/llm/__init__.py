"""Training-data preparation: cleaning, near-duplicates, mixing, tokenising and scoring of text documents."""
