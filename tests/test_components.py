import random

import pytest

from staywise.operators.components import connected_components


@pytest.mark.parametrize("nodes, links", [(10, 0), (50, 30), (200, 150), (200, 400)])
def test_components_of_random_links(spark, nodes, links):
    rng = random.Random(nodes + links)
    pairs = [(rng.randrange(-nodes, nodes), rng.randrange(-nodes, nodes)) for _ in range(links)] + [(None, 1), (2, None), (3, 3)]
    pairs += [(nodes * 2, k) for k in range(3)] + [(nodes * 3 + k, nodes * 3 + k + 1) for k in range(40)]
    label = {n: n for a, b in pairs if a is not None and b is not None and a != b for n in (a, b)}
    for _ in label:
        for a, b in pairs:
            if a in label and b in label:
                label[a] = label[b] = min(label[a], label[b])
    found = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted(label.items())
