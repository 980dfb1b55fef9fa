"""The enrichment models and the two marts, implemented as DataFrame transformations."""
