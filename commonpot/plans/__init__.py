"""Reports and analyses, implemented as DataFrame transformations.

Plans do not publish output, but those that reuse an intermediate result or need its size compute
that result eagerly when called.

Unless a plan states otherwise, duplicate rows are counted, sums ignore nulls and default to 0, and
strings are compared and sorted by code point without normalization.
"""
