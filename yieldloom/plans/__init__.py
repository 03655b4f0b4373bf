"""DataFrame-to-DataFrame transformations for the study. They do not read input paths or publish outputs."""
