"""Change data capture (CDC) for ortholog calls after the initial extract."""
