"""Training, persistence, scoring and evaluation of the models that rank accounts by risk."""
