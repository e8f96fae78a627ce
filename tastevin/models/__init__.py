"""Trainable components: the preprocessor, five classifiers and hyperparameter search.

A classifier is an immutable set of hyperparameters with a ``fit(training_set)`` method. The fitted
model provides ``transform(df)``, which lazily adds ``prediction`` and ``score`` columns, and can be
saved with ``to_table`` and loaded with ``from_table``.
"""
