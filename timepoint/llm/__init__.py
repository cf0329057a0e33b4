"""Text preprocessing for language-model training: filtering, deduplication, search, tokenization and packing.

Operators take a DataFrame of documents (``doc_id``, ``text``) or vectors (``vec_id``, ``embedding``). They never
truncate text, and they return an empty result for empty input. Operators that *add* columns preserve the input
columns, overwriting any with the same name; those that return their own schema ignore extra input columns.

Operator modules, with their supporting modules in parentheses:

- ``quality`` (``text_signals``), ``language`` (``byte_network``), ``licenses`` (``license_notices``)
- ``near_duplicates`` (``minhash``, ``hamming_join``), ``repeated_spans`` (``suffix_sort``)
- ``embedding_dedup`` (``cover_tree``), ``vector_search`` (``bit_slices``)
- ``bpe``, ``token_counts``, ``packing`` (``word_tokenizer``)

Shared utilities are in ``components``, ``spread``, ``tasks`` and ``vectors``. ``queries`` runs the operators on a
directory of tables.
"""

from pyspark import cloudpickle

import timepoint

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(timepoint)
