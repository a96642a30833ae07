"""Column expressions shared by the operators.  All run inside the JVM."""

from keyline.functions.text import (is_blank, java_trim, split_first_last,
                                    split_name_address, full_name)
from keyline.functions.hashing import murmur2, kafka_partition
from keyline.functions.lines import tagged_line
from keyline.functions.time import epoch_ms

__all__ = ["is_blank", "java_trim", "split_first_last", "split_name_address",
           "full_name", "murmur2", "kafka_partition", "tagged_line", "epoch_ms"]
