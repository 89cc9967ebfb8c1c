"""Models: saved-parameter loading, linear least squares, random forest and a recurrent network."""
