"""chartscope: how the popularity of music genres varies with a numeric area indicator.

The library turns raw logs (an indicator export, a chart page log, a track lookup log and a
genre vocabulary) into genre counts per indicator bucket, tier shares, rankings and
comparison matrices.  Every step is a plain function from DataFrames to DataFrames, so
Catalyst plans a whole job at once and the work runs where the data lives.
"""

__version__ = "0.1.0"
