"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface and, at its
end, the job that applies the operator to the tables of a folder.  Operators
read only the columns they are told to read, so extra columns of any name do
no harm.
"""
