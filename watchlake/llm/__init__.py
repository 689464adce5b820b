"""Text corpus preparation for language-model training.

Operators read `doc_id` and `text` from a document table, or `page_id`, `url` and `html` from a page
table. Other columns may have any name: metric operators ignore them, and filtering operators pass
them through unchanged. Nothing else in the library depends on this package.
"""
