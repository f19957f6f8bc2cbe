"""Plain-Python helpers that the tests compare with."""


def components_of(items, linked) -> dict:
    """A name for the component of each item, by comparing all pairs."""
    items, group = sorted(items), {}
    for item in items:
        if item in group:
            continue
        group[item], todo = item, [item]
        while todo:
            here = todo.pop()
            for other in items:
                if other not in group and linked(here, other):
                    group[other] = item
                    todo.append(other)
    return group
