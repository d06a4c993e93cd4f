"""DataFrame-to-DataFrame operators: cleaning, modelling, reports, checks, profiling."""
