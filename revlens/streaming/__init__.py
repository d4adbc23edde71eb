"""Streaming jobs over the request feed and the review feed.

dedup        exactly-once request stream from at-least-once deliveries
scoring      scoring streams that answer every request and append valid ones to a log
hourly       hourly verdict and volume monitors, kept current as requests arrive
incremental  labelled pairs kept current as reviews arrive
"""
