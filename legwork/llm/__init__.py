"""Operators that prepare a text corpus for training language models.

The operators take *documents*: rows with an integer ``doc_id``, a ``text`` and, for some operators, a ``source``
or a ``lang``. Null text is always treated as empty, text is read in full regardless of length, and empty input
produces empty output. Extra columns may have any name. Operators that return documents pass those columns
through unchanged, but overwrite any that share a name with a result column. Operators that decode text turn
invalid UTF-8 bytes into replacement characters.

``language``          language identification
``exact_duplicates``  streaming exact deduplication with keyed state
``near_duplicates``   near-duplicate clustering by word shingle similarity
``fingerprints``      fingerprinting and document clustering by edit distance
``line_templates``    boilerplate line removal, including lines with variable fields
``credentials``       detection of secrets and their associated identifiers and endpoints
``token_counts``      exact token counts for every prefix
``mixing``            weighted mixing of sources
``sharding``          sharding stratified by source
``packing``           token packing into fixed-length sequences
``queries``           entry points that run each operator on a directory of tables
"""

import sys

from legwork.scaling.python_tasks import register_module_by_value

register_module_by_value(sys.modules[__name__])
