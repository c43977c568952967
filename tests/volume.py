"""Test helper for measuring shuffle write volume."""


def measure_shuffle_bytes(spark, action):
    """Run `action()` and return its result along with the shuffle bytes written by its stages."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    return action(), get_total_shuffle_bytes() - bytes_before
