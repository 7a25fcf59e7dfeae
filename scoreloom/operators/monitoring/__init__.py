"""Reports on the stored history of runs, results and scores."""
