"""Analysis building blocks, each a ``DataFrame -> DataFrame`` function."""
