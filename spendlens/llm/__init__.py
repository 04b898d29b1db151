"""Operators that prepare text corpora for language-model training, each a module of its own.

`repeated_spans` and `repeated_windows` remove repeated passages, `exact_copies` and `near_copies`
find copied documents, `contamination` finds benchmark text, `quality` and `toxicity` score
documents, `pieces` samples SentencePiece segmentations, `tool_calls` formats chats and `warc`
archives web pages.
"""
