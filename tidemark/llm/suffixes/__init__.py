"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus.

A *window* is a substring of the minimum length that counts as a repeat. The stages are:

1. ``sampling`` selects one suffix per window by content, so identical windows select the same one.
2. ``index`` sorts each batch's sampled suffixes into a suffix array, merge-scans it against the
   existing levels for long matches, and merges levels of equal size.
3. ``extension`` extends the matches in both directions to determine exactly which windows repeat.
4. ``dedup`` removes the bytes covered by those windows.

Each row passed between stages represents the windows starting at byte offsets ``first`` through
``last`` in the text identified by ``doc`` and ``version``.
"""
