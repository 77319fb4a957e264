"""quarry: batch and streaming analytics over raw delimited text, built on Spark DataFrames.

Four families of work share one set of readers and writers:

* text       - token counts and text profiles over raw text lines
* students   - a full outer merge of student lines with mark lines
* ratings    - per-user rating histories, co-rated item pairs and item similarity
* graph      - capped single-source shortest paths with full routes, and graph profiles

Every operator is a DataFrame -> DataFrame function built from Spark's own
expressions, so Catalyst plans, prunes and pushes down the whole job.
"""

__version__ = "0.1.0"
