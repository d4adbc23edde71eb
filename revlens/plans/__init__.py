"""Batch jobs.  Each public job takes ``(spark, data_dir)`` and returns a DataFrame.

labelling       labelled review/description pairs, threshold sweep
overlap         overlap scores, histogram, quantiles, per-category overlap
label_reports   label balance, constant baseline, label mix by business, category, month
quality         null reports, dedup, orphans, relisted businesses, corpus balance
words           review words, top words, category counts, distinct words per business
encoding        vocabulary, word-piece encodings, length profile, unknown rate, model inputs
training        split, training, history, reload, config grid, bundle evaluation, features
validation      models judged on unseen sources, ad training without sarcastic reviews
release         choosing, judging and publishing a model and cut-off per task
cases           reviews that speak against a description, words behind a verdict
claims          advertised categories that reviews mention
drift           users' stars over the years, the ad bundle's scores per month
backfill        scoring the review base, shares by business, category and stars, rescoring logs
requests        request parsing, validation, delay quantiles, reply bodies
logs            verdict shares and repeated entries of the prediction logs
configs         training-configuration checks
files           CSV round trip and folder-of-tables loading
"""
