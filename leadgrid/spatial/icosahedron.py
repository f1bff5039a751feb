"""Small lookup tables for the fixed geometry of the global hexagonal grid (H3).

The globe is projected onto the 20 faces of an icosahedron. Each face has a hexagonal lattice, represented here with
complex numbers: at resolution 0 the face centre is 0, its vertices are two steps away at 0, 120 and 240 degrees,
and its edge midpoints are one step away, between the vertices.
"""

import cmath
import math
from functools import cache
from itertools import product

import numpy as np

# The published H3 orientation, in radians: for each face, the latitude and longitude of its centre and the
# azimuth of its first vertex.
FACES = (
    (0.803582649718989942, 1.248397419617396099, 5.619958268523939882),
    (1.307747883455638156, 2.536945009877921159, 5.760339081714187279),
    (1.054751253523952054, -1.347517358900396623, 0.780213654393430055),
    (0.600191595538186799, -0.450603909469755746, 0.430469363979999913),
    (0.491715428198773866, 0.401988202911306943, 6.130269123335111400),
    (0.172745327415618701, 1.678146885280433686, 2.692877706530642877),
    (0.605929321571350690, 2.953923329812411617, 2.982963003477243874),
    (0.427370518328979641, -1.888876200336285401, 3.532912002790141181),
    (-0.079066118549212831, -0.733429513380867741, 3.494305004259568154),
    (-0.230961644455383637, 0.506495587332349035, 3.003214169499538391),
    (0.079066118549212831, 2.408163140208925497, 5.930472956509811562),
    (0.230961644455383637, -2.635097066257444203, 0.138378484090254847),
    (-0.172745327415618701, -1.463445768309359553, 0.448714947059150361),
    (-0.605929321571350690, -0.187669323777381622, 0.158629650112549365),
    (-0.427370518328979641, 1.252716453253507838, 5.891865957979238535),
    (-0.600191595538186799, 2.690988744120037492, 2.711123289609793325),
    (-0.491715428198773866, -2.739604450678486295, 3.294508837434268316),
    (-0.803582649718989942, -1.893195233972397139, 3.804819692245439833),
    (-1.307747883455638156, -0.604647643711872080, 3.664438879055192436),
    (-1.054751253523952054, 1.794075294689396615, 2.361378999196363184),
)

# A base cell that spans several faces takes its orientation from its home face. These list, for each band of five
# faces, the edges whose midpoint cell has that face as its home; and the faces that are home to their first vertex.
HOME_EDGES = ((0, 1), (2,), (0,), (1, 2))
HOME_CORNER_FACES = (0, *range(5, 15), 19)

# The length of a resolution 0 step in the plane tangent to the unit sphere.
BASE_STEP = (3 - math.sqrt(5)) / 2

_UNIT_DIRECTIONS = tuple(
    cmath.rect(1, direction * math.pi / 3) for direction in range(6)
)
_EDGE_MIDPOINTS = _UNIT_DIRECTIONS[1::2]


@cache
def face_axes(face: int) -> np.ndarray:
    """Return the face's 3D orthonormal basis: its centre vector and the x and y axes of its plane."""
    lat, lng, azimuth = FACES[face]
    centre = np.array(
        [math.cos(lat) * math.cos(lng), math.cos(lat) * math.sin(lng), math.sin(lat)]
    )
    east = np.array([-math.sin(lng), math.cos(lng), 0.0])
    x_axis = math.cos(azimuth) * np.cross(centre, east) + math.sin(azimuth) * east
    return np.array([centre, x_axis, np.cross(centre, x_axis)])


def build_face_transforms() -> list[dict]:
    """Return the adjacent ``face`` and the coordinate transform ``z * turn + shift`` for each face and edge."""
    transforms = []
    for face, edge in product(range(len(FACES)), range(3)):
        neighbour, rotation, translation = _get_face_transform(face, edge)
        transforms.append(
            {
                "face": neighbour,
                "turn": _to_axial(rotation),
                "shift": _to_axial(translation),
            }
        )
    return transforms


def build_descendant_lookup() -> list[dict]:
    """Return a cell's 49 descendants two resolutions finer, sorted by ``q`` and ``r`` modulo 7.

    ``path`` has one digit per resolution: 0 for the centre child, 1 to 6 for the children at 0 to 300 degrees.
    """
    children = list(enumerate((0j, *_UNIT_DIRECTIONS)))
    cells = (
        {
            **_to_axial(coarse_offset * (2 + _UNIT_DIRECTIONS[1]) + fine_offset),
            "path": f"{coarse_digit}{fine_digit}",
        }
        for (coarse_digit, coarse_offset), (fine_digit, fine_offset) in product(
            children, children
        )
    )
    return sorted(cells, key=lambda cell: (cell["q"] % 7, cell["r"] % 7))


@cache
def base_cells() -> list[dict | None]:
    """Return the base cell for each face and each ``q`` and ``r`` from -2 to 2, or None if it does not overlap the face.

    Base cells are numbered from north to south. ``turns`` is indexed by the first non-zero digit of a path and gives
    the number of 60-degree rotations that align the path with the cell's home face.
    """
    home_positions = [(face, 2 + 0j) for face in HOME_CORNER_FACES]
    for face in range(len(FACES)):
        home_positions += [
            (face, position)
            for position in (
                0j,
                *_UNIT_DIRECTIONS[::2],
                *(_EDGE_MIDPOINTS[edge] for edge in HOME_EDGES[face // 5]),
            )
        ]
    home_positions.sort(key=lambda home: -_to_unit_vector(*home)[2])
    centres = np.array([_to_unit_vector(*home) for home in home_positions])

    def build_entry(face: int, position: complex) -> dict:
        cell_number = int(np.argmax(centres @ _to_unit_vector(face, position)))
        home_face, home_position = home_positions[cell_number]
        if home_position == 2:
            return {
                "number": cell_number,
                "turns": _get_pentagon_rotations(face, position, home_face),
            }
        rotation_by_face = {
            neighbour: rotation
            for neighbour, rotation, _ in (
                _get_face_transform(face, edge) for edge in range(3)
            )
        }
        return {
            "number": cell_number,
            "turns": [_to_direction_index(rotation_by_face.get(home_face, 1))] * 7,
        }

    positions = [
        q + r * _UNIT_DIRECTIONS[1] for q, r in product(range(-2, 3), repeat=2)
    ]
    overlap_mask = [
        all((position / midpoint).real < 1.75 for midpoint in _EDGE_MIDPOINTS)
        and abs(position) < 2.25
        for position in positions
    ]
    return [
        build_entry(face, position) if overlaps_face else None
        for face in range(len(FACES))
        for position, overlaps_face in zip(positions, overlap_mask, strict=True)
    ]


def _get_pentagon_rotations(face: int, vertex: complex, home_face: int) -> list[int]:
    """Return the rotations for the pentagon where five faces meet; its home orientation omits the 240-degree sector."""
    inward_direction, faces_to_home = _to_direction_index(-vertex), 0
    while face != home_face:
        face, rotation, translation = _get_face_transform(
            face, _to_direction_index(vertex) // 2
        )
        vertex, faces_to_home = vertex * rotation + translation, faces_to_home + 1
    sectors = (3, 5, 0, 1, 2)
    return [
        0,
        *(
            (
                sectors[
                    (faces_to_home + (direction - inward_direction + 3) % 6 - 3) % 5
                ]
                - direction
            )
            % 6
            for direction in range(6)
        ),
    ]


@cache
def _get_face_transform(face: int, edge: int) -> tuple[int, complex, complex]:
    midpoint = _to_unit_vector(face, _EDGE_MIDPOINTS[edge])
    candidates = product(
        (other_face for other_face in range(len(FACES)) if other_face != face),
        _EDGE_MIDPOINTS,
    )
    neighbour, neighbour_midpoint = max(
        candidates, key=lambda candidate: midpoint @ _to_unit_vector(*candidate)
    )
    return (
        neighbour,
        -neighbour_midpoint / _EDGE_MIDPOINTS[edge],
        2 * neighbour_midpoint,
    )


def _to_unit_vector(face: int, position: complex) -> np.ndarray:
    point = np.array(
        [1, position.real * BASE_STEP, position.imag * BASE_STEP]
    ) @ face_axes(face)
    return point / np.linalg.norm(point)


def _to_direction_index(direction: complex) -> int:
    return round(cmath.phase(direction) * 3 / math.pi) % 6


def _to_axial(position: complex) -> dict[str, int]:
    r = position.imag / _UNIT_DIRECTIONS[1].imag
    return {"q": round(position.real - r / 2), "r": round(r)}
