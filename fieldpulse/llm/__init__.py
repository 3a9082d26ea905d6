"""Operators that turn a raw text corpus into training data.

Each module holds one operator as ``DataFrame -> DataFrame`` functions;
``queries`` applies them to a folder of tables. Nothing else in the library
imports this subpackage.
"""
