"""Jobs that turn a raw text corpus into language-model training data.

Each module holds one operator with a general DataFrame interface; ``jobs``
applies them to the tables of a corpus folder (``documents``, ``labels``,
``benchmark``, ``pages``).  Nothing else in the library imports this package.
"""
