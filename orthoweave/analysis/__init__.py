"""Reports on orthologs, knockout viability, scores and genome positions."""
