"""DataFrame operators of the engine, grouped by the data they work on:

- ``indexing``: corpus to postings, weights and corpus statistics;
- ``index_lines``: the exported text index, parsed and chosen per term;
- ``score_lines``: saved search scores, parsed and ranked;
- ``store``: the versioned term store, its cells, postings and reloads;
- ``search``: all-words ranked search, singly or as a table of requests;
- ``ranking``: distributed row numbering that holds with hot groups.
"""
