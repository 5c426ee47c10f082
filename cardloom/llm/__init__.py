"""Operators that turn a text corpus into language-model training data.

Each module holds one operator; ``queries`` applies them to stored tables.  All of
them read whole texts and whole tables, and run as Spark jobs whose tasks hold a
bounded part of the corpus."""
