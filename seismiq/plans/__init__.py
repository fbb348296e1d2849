"""Jobs that read a data folder and run operators, and the analysis registry."""
