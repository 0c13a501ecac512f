"""Operators that prepare text for training language models, each a function over DataFrames.

``bpe`` encodes and decodes tokens, ``toxicity`` and ``langid`` classify, ``secrets`` finds
credentials, ``passages`` and ``ngram_join`` find near copies, ``decontaminate`` finds benchmark
text, ``urls`` and ``quality`` filter, and ``chat`` renders dialogues. ``runs`` finds repeating stretches,
``token_files`` stores token ids, and ``alignment`` matches two tokenizers. ``queries`` applies each to
a folder of tables.
"""
