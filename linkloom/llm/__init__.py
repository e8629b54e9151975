"""Operators that turn a raw corpus into training data for language models.

| Module            | What it does                                                        |
| ----------------- | ------------------------------------------------------------------- |
| `url_filter`      | Filters URLs using rules and learned path templates                 |
| `quality`         | Scores texts by k-nearest-neighbour voting over labelled examples   |
| `toxicity`        | Scores texts with calibrated boosted trees                          |
| `lm_scoring`      | Scores texts by how much better a target model predicts them        |
| `minhash_dedup`   | Clusters near-duplicate texts by word shingle overlap               |
| `embedding_dedup` | Clusters near-duplicate vectors by cosine similarity                |
| `search`          | Runs exact top-k inner product search for a set of queries          |
| `mixing`          | Upsamples and downsamples sources to match target weights           |
| `chat`            | Renders chat logs as transcripts with loss masks                    |
| `packing`         | Tokenizes texts and packs them into fixed-length sequences          |

`queries` binds them to a directory of tables. The rest of the library does not use this package.
"""
