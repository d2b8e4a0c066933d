"""User-feed graph analytics: similarity, community detection, ranking and identity resolution."""
