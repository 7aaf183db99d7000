"""Ready-made warehouse models, summaries and jobs built from the generic operators."""
