"""End-to-end plans of the study and the registered jobs that run them on a data folder."""
