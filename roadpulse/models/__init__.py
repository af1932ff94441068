"""Training, persistence, scoring and evaluation of random forests that predict sensor values."""
