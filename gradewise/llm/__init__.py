"""Jobs that prepare text, page and vector collections for training language models.

Each module holds one operator with a general interface and one function of
(spark, folder) that applies it to the whole table it is meant for. Nothing
outside this subpackage imports it.
"""
