"""Read captured device traffic and parse it into data points."""
