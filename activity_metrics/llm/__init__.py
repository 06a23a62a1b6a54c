"""Operators for preparing language-model training data on Spark.

Each module holds one operator with its general interface and the thin job
that applies it to a folder of tables:

``bpe`` tokenise and detokenise text; ``near_duplicates`` link texts by word
shingles; ``language`` and ``toxicity`` classify by compression; ``pii`` find
personal data; ``exact_search`` and ``lsh_search`` nearest vectors;
``mixing`` draw sources to target weights; ``html_text`` main text of web
pages; ``ngram_model`` score text with an n-gram model; ``source_divergence``
compare the words of sources; ``exact_dedup`` find equal texts; ``lexical_search``
rank documents for queries.
"""
