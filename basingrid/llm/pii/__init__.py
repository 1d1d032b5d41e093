"""Finding and redacting personal data, with SQL expressions alone.

Strict patterns give spans that are certain. Loose ones propose overlapping candidates, boosted
trees score each by its format and its context, and thresholds that were calibrated on held-out
examples decide which are added.
"""
