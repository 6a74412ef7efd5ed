"""DataFrame-to-DataFrame operators.

Each operator processes all samples in a single query plan. Where an operator takes `by`, those
grouping columns identify a track or a comparison, so samples, replicate groups and size classes
share the same code.
"""
