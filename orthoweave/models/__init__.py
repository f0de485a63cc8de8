"""Models that impute missing evidence for genes and orthologs."""
