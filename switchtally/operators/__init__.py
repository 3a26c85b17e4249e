"""DataFrame-to-DataFrame transformations, shared by batch jobs, streams and ad hoc queries."""
