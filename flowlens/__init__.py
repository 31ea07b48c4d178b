"""flowlens: network-traffic classification on Spark.

Capture rows exported by a packet analyzer are cleaned into packets, grouped into directional
flows and bursts, given a standardized window of their neighbours, and used to train, apply and
evaluate a classifier that names the application behind each packet.
"""

__version__ = "0.1.0"
