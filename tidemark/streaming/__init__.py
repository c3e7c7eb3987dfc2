"""Structured Streaming forms of the jobs.

Sources are folders of files read as streams (or Kafka topics mapped onto the
same columns); results go to file sinks in append mode, or to keyed tables
updated after each micro-batch. Every job keeps its state in a checkpoint under
the cluster's shared folder and can be stopped and restarted at any time.
"""
