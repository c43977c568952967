"""Storage for job results: output tables and scratch space in the cluster's shared directory."""
