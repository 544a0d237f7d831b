"""User growth jobs covering funnels, retention, labels and attribution."""
