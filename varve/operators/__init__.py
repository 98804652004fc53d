"""DataFrame transformations that are independent of any table or business date.

Any key may be heavily skewed, so every operator follows three rules:

* Rows are aggregated before they are shuffled.
* A window spans an entire key only when the date grain bounds its size, such as one row per key and day.
  Finer-grained histories use ``sequences``, which splits a hot key's rows across many tasks.
* Joins with an unbounded number of rows per key use ``joins``, which salts hot keys.

On large inputs those two modules measure and sample the data eagerly; everything else is lazy.
"""
