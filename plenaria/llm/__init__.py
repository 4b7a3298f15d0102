"""Operators that prepare a text corpus for training language models.

Documents have an integer ``doc_id`` and a ``text``. Each operator reads only the columns listed in
its docstring, so other columns can have any name. Nothing else in the library depends on this
package.
"""
