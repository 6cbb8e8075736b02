"""The check catalogue, job entry points and declarative spec runs."""
