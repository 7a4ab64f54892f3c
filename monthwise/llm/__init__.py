"""Text corpus preparation for language model training.

Operators take DataFrames and read only the columns they document, so extra columns never cause name collisions.
``queries`` applies them to the standard tables. Nothing else in the library depends on this package.
"""
