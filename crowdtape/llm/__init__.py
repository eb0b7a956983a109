"""Operators that turn a raw text corpus into training data for language models.

Each module implements one end-to-end job, from input tables to output. See README.md in this folder
for the list. The rest of crowdtape does not depend on this package.
"""

from crowdtape.session import register_pickle_by_value

register_pickle_by_value(__name__)
