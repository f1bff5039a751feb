"""Text preparation for language-model training: filtering, deduplication, tokenization and packing."""

import sys

from leadgrid.operators import components
from leadgrid.sources import task_files
from leadgrid.tasks import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__], components, task_files)
