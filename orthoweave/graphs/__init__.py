"""Graph analysis of genes connected by ortholog calls or shared synonyms."""
