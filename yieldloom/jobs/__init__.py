"""Pipeline jobs. Each takes a ``Study``, runs plans, writes the output to the study's store and reports on it."""
