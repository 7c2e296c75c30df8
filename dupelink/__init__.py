"""dupelink: duplicate detection and record linkage as Spark DataFrame jobs.

The library finds exact copies by fingerprint, cleans multilingual product
text, builds blocking keys from brands, model shapes and colours, scores
candidate pairs inside bounded blocks, groups matches into clusters and
measures the result against labelled pairs.  Every step is a lazy
DataFrame-to-DataFrame function made from Spark's built-in expressions.
"""

from dupelink.session import build_session, scratch_dir

__all__ = ["build_session", "scratch_dir"]
