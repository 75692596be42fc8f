"""Repurchase models, fitted for all segments in the same jobs.

They work on rows with ``customer_id``, the features, the label ``will_return`` and ``usage``. Only
rows whose usage is "train" are learnt from.
"""
