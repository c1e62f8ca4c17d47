"""DataFrame-level building blocks shared by the models, reports and loads."""
