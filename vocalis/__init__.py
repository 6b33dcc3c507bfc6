"""vocalis: Spark jobs for labelled speech-emotion audio corpora.

The library turns raw audio deliveries into a labelled catalog, speaker-disjoint
splits, acoustic feature sequences and spectrogram images, and turns training logs
and model scores into reports. Every job is a plain function over DataFrames, so
jobs compose with ``DataFrame.transform`` and run unchanged from a laptop to a
cluster.
"""

__version__ = "0.1.0"
