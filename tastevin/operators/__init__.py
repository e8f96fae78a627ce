"""DataFrame operators for any labelled dataset.

They share a few column names: ``row_id`` (a unique integer), ``label`` and ``prediction`` (0 or 1)
and ``score`` (the probability of class 1). Feature and grouping columns are passed as arguments.
"""
