"""Import, pairwise correlation with greedy pruning, and classifier fitting and scoring."""
