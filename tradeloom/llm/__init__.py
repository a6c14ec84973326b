"""Operations on text corpora for preparing language-model training data.

Each module holds one operator with its own interface and the jobs of ``(spark, data_dir)`` that apply it to the
stored tables. Nothing else in the library depends on this subpackage.
"""
